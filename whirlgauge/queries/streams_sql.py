"""DuckDB SQL batch equivalents of some streaming queries. Tests compare them with the final streaming results."""

_RECEIVED_CTE = "received AS (SELECT DISTINCT *, floor(seq / 4096)::BIGINT AS frame_id FROM live_samples)"

COMPLETED_FRAMES = f"""
WITH {_RECEIVED_CTE}
SELECT recording, frame_id, max(received_at) AS completed_at, list(vibration_1 ORDER BY seq) AS vibration_1,
       list(vibration_2 ORDER BY seq) AS vibration_2, list(vibration_3 ORDER BY seq) AS vibration_3
FROM received GROUP BY recording, frame_id HAVING count(*) = 4096
"""

UNFINISHED_FRAMES = f"""
WITH {_RECEIVED_CTE},
timed AS (SELECT *, min(received_at) OVER (PARTITION BY recording, frame_id) AS started_at FROM received)
SELECT recording, frame_id, started_at,
       (count(*) FILTER (epoch_us(received_at) - epoch_us(started_at) <= 60000000))::INT AS n_on_time,
       count(*)::INT - n_on_time AS n_late, 4096 - count(*)::INT AS n_lost
FROM timed GROUP BY recording, frame_id, started_at HAVING n_on_time < 4096
"""

RESENT_FRAMES = """
SELECT partition_no, offset_no, kafka_timestamp AS first_at, max(kafka_timestamp) OVER copies AS last_at,
       count(*) OVER copies AS n_copies
FROM frame_messages WHERE octet_length(msg_value) > 0
WINDOW copies AS (PARTITION BY msg_value)
QUALIFY row_number() OVER (PARTITION BY msg_value ORDER BY kafka_timestamp, partition_no, offset_no) = 1
"""
