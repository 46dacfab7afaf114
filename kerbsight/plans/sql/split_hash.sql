-- The training table with each row's bucket and side.
-- uses: training_table
SELECT
    *,
    (
        ('0x' || left(md5('42|' || road_segment_id || '|' || epoch_us(observed_at)), 8))::BIGINT
        % 10000
    )::INTEGER AS bucket,
    if(bucket < 8000, 'train', 'test') AS split_name
FROM training_table
