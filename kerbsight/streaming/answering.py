"""Serve a stream of requests, picking up new model versions as they are published."""

from collections.abc import Callable, Iterator, Mapping
from datetime import datetime
from functools import lru_cache
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kerbsight.functions.clock import wall_time
from kerbsight.jobs.incremental import StoredTable
from kerbsight.jobs.serving import JSON_RESPONSE_SCHEMA, build_json_responses
from kerbsight.operators.increments import filter_new_rows
from kerbsight.operators.recommender import Recommender, answer_not_ready
from kerbsight.operators.requests import (
    parse_and_validate_bodies,
    check_requests,
    with_iso_weekday,
)
from kerbsight.schemas import RESPONSE_FIELD_TYPES
from kerbsight.sources.ledger import Table
from kerbsight.sources.model_store import ModelStore, Version
from kerbsight.sources.scratch import materialize
from kerbsight.streaming.runner import Trigger, start_stream

_MAX_OPEN_VERSIONS = 8


class ResponseTable(StoredTable):
    """Stores one response per request, with the model version that produced it."""

    table = Table(
        "responses",
        f"request_id bigint, version int, status string, {RESPONSE_FIELD_TYPES}",
        ("request_id",),
    )


class JsonResponseTable(StoredTable):
    """Stores one JSON response per processed message, including null fields."""

    table = Table(
        "responses", JSON_RESPONSE_SCHEMA, ("message_id",), file_format="json"
    )
    answered = Table(
        "answered",
        "message_id bigint, received_at timestamp_ntz",
        ("message_id",),
        "received_at",
    )
    supporting = (answered,)

    def add(self, validated_df: DataFrame, recommender: Recommender) -> None:
        """Append responses for the messages in `validated_df` that have not been processed yet.

        Redelivered messages keep their `received_at`, so deduplication only reads matching dates.
        """
        with self.ledger.batch() as batch:
            new_df = materialize(validated_df, "arrived")
            if batch.number > 0:
                existing_df = self.ledger.read_days(self.answered, like=new_df)
                new_df = materialize(
                    filter_new_rows(new_df, existing_df, self.answered.key),
                    "unanswered",
                )
            batch.write(self.answered, new_df)
            batch.write(self.table, build_json_responses(recommender, new_df))


def start_response_stream(
    model_dir: str,
    requests: DataFrame,
    output: str,
    *,
    overrides: Mapping[str, float] | None = None,
    iso_weekday: bool = False,
    as_received: bool = False,
    trigger: Trigger = None,
) -> StreamingQuery:
    """Append a response for each incoming request to the `ResponseTable` in `output`.

    Each micro-batch uses the currently active model version, and startup fails if there is none.
    With `as_received`, each request instead uses the version active at its `received_at`, however
    late it is logged, or gets status `not_ready` if there was none. `overrides` replaces default
    weather and road feature values, and `iso_weekday` numbers weekdays from Monday.

    Commits are keyed by batch ID, so a restart neither loses nor duplicates a micro-batch.
    """
    spark = requests.sparkSession
    store = ModelStore(spark, model_dir)
    ledger = ResponseTable(spark, output).ledger
    if not as_received:
        store.version()

    @lru_cache(maxsize=_MAX_OPEN_VERSIONS)
    def get_handler(version_number: int | None) -> Callable[[DataFrame], DataFrame]:
        if version_number is None:
            return answer_not_ready
        return store.recommender(version_number, overrides).answer

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if ledger.has_batch(batch_id):
            return
        if as_received:
            groups = _group_by_model_version(batch_df, store.versions())
        else:
            groups = [(store.version().number, batch_df)]
        prepared_groups = []
        for version_number, group_df in groups:
            validated_df = check_requests(
                group_df.withColumn("version", F.lit(version_number).cast("int"))
            )
            prepared_groups.append(
                (
                    get_handler(version_number),
                    with_iso_weekday(validated_df) if iso_weekday else validated_df,
                )
            )
        with ledger.batch(batch_id) as batch:
            for handler, validated_df in prepared_groups:
                # Materialize to avoid reparsing: each large-table join samples its input first.
                batch.write(
                    ResponseTable.table, handler(materialize(validated_df, "checked"))
                )

    return start_stream(requests, ledger, process_batch, trigger)


def start_json_response_stream(
    model_dir: str,
    messages: DataFrame,
    output: str,
    *,
    overrides: Mapping[str, float] | None = None,
    iso_weekday: bool = False,
    trigger: Trigger = None,
) -> StreamingQuery:
    """Append a JSON response for each incoming JSON body to the `JsonResponseTable` in `output`.

    Each message is processed once, using the model version active when it first arrives, regardless
    of late or duplicate delivery. Invalid bodies get status 422. Startup fails without a model.
    """
    spark = messages.sparkSession
    store = ModelStore(spark, model_dir)
    table = JsonResponseTable(spark, output)
    store.version()
    get_recommender = lru_cache(maxsize=1)(
        lambda version_number: store.recommender(version_number, overrides)
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        validated_df = (
            with_iso_weekday(parse_and_validate_bodies(batch_df))
            if iso_weekday
            else parse_and_validate_bodies(batch_df)
        )
        table.add(validated_df, get_recommender(store.version().number))

    return start_stream(messages, table.ledger, process_batch, trigger)


def _group_by_model_version(
    df: DataFrame, versions: list[Version]
) -> Iterator[tuple[int | None, DataFrame]]:
    """Group requests by the model version number that was active when they were received."""
    received_at = F.coalesce("received_at", wall_time(datetime.min))
    earliest, latest = df.agg(F.min(received_at), F.max(received_at)).first()
    if earliest is None:
        return
    history = sorted((version.published_at, version.number) for version in versions)
    for (start, version_number), (end, _) in pairwise(
        [(datetime.min, None), *history, (None, None)]
    ):
        if start > latest or (end is not None and end <= earliest):
            continue
        group_df = df.filter(received_at >= wall_time(start))
        if end is not None:
            group_df = group_df.filter(received_at < wall_time(end))
        if not group_df.isEmpty():
            yield version_number, group_df
