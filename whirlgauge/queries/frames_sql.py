"""The framing and screening queries, stated a second time in DuckDB SQL. The tests compare the two."""

_NUMBERED_CTE = """
numbered AS (
    SELECT *, row_number() OVER in_time - 1 AS seq, (row_number() OVER in_time - 1) // 4096 AS frame_id,
           lag(sample_id) OVER in_time AS id_before
    FROM sensor_samples WINDOW in_time AS (PARTITION BY recording ORDER BY sample_id)
)"""

_FRAMES_CTE = f"""{_NUMBERED_CTE},
frames AS (
    SELECT recording, frame_id, min(sample_id) AS first_id, max(sample_id) AS last_id,
           list(vibration_1 ORDER BY seq) AS vibration_1, list(vibration_2 ORDER BY seq) AS vibration_2,
           list(vibration_3 ORDER BY seq) AS vibration_3,
           count(*) FILTER (isfinite(vibration_1) AND isfinite(vibration_2) AND isfinite(vibration_3)) = 4096
               AS is_clean
    FROM numbered GROUP BY recording, frame_id HAVING count(*) = 4096
)"""

_STACKED_CTE = f"""{_FRAMES_CTE},
stacked AS (
    SELECT *, recording[-1] AS purpose, recording[-2]::INT AS level,
           row_number() OVER (PARTITION BY recording[-1] ORDER BY recording[-2], recording, frame_id) - 1 AS stack_no,
           count(*) OVER (PARTITION BY recording[-1]) // 5 AS subset_size
    FROM frames WHERE is_clean AND regexp_matches(recording, '[0-4][DE]$')
)"""

SAMPLE_POSITIONS = f"""
WITH {_NUMBERED_CTE}
SELECT recording, sample_id, seq, frame_id, (seq % 4096)::INT AS pos,
       count(*) OVER (PARTITION BY recording, frame_id) = 4096 AS in_whole_frame
FROM numbered
"""

WHOLE_FRAMES = f"WITH {_FRAMES_CTE} SELECT * FROM frames"

LABELLED_SIGNALS = f"""
WITH {_STACKED_CTE}
SELECT recording, frame_id, purpose, level, (level > 0)::INT AS label, stack_no,
       vibration_1 || vibration_2 || vibration_3 AS signal
FROM stacked
"""

EQUAL_SUBSETS = f"""
WITH {_STACKED_CTE}
SELECT recording, frame_id, level, (stack_no // subset_size + 1)::INT AS subset_no, 'Class ' || subset_no AS class_name
FROM stacked WHERE purpose = 'E' AND stack_no < 5 * subset_size
"""

FRAME_STATISTICS = f"""
WITH {_FRAMES_CTE},
channels AS (
    SELECT recording, frame_id, unnest([1, 2, 3]) AS channel, unnest([vibration_1, vibration_2, vibration_3]) AS signal
    FROM frames WHERE is_clean
),
centered AS (
    SELECT recording, frame_id, channel, mean_value, unnest(signal) - mean_value AS d
    FROM (SELECT *, if(list_min(signal) = list_max(signal), signal[1], list_avg(signal)) AS mean_value FROM channels)
)
SELECT recording, frame_id, channel, mean_value, sqrt(avg(d * d)) AS rms, max(abs(d)) AS peak,
       peak / nullif(rms, 0) AS crest, avg(d ** 4) / nullif(rms, 0) ** 4 AS kurtosis
FROM centered GROUP BY recording, frame_id, channel, mean_value
"""

SENSOR_FAULTS = f"""
WITH {_NUMBERED_CTE},
readings AS (
    SELECT recording, sample_id, seq, unnest([1, 2, 3]) AS channel,
           unnest([if(isfinite(x), x + 0, NULL) FOR x IN [vibration_1, vibration_2, vibration_3]]) AS stuck_value
    FROM numbered
),
runs AS (
    SELECT *, seq - row_number() OVER (PARTITION BY recording, channel, stuck_value ORDER BY seq) AS run FROM readings
)
SELECT recording, channel, min(sample_id) AS first_id, max(sample_id) AS last_id,
       if(stuck_value IS NULL, 'missing', 'stuck') AS fault, count(*) AS n_samples, stuck_value
FROM runs GROUP BY recording, channel, stuck_value, run HAVING stuck_value IS NULL OR count(*) >= 64
"""

ID_GAPS = f"""
WITH {_NUMBERED_CTE}
SELECT recording, id_before, sample_id AS id_after, sample_id - id_before - 1 AS n_missing, frame_id,
       seq % 4096 > 0 AS inside_frame
FROM numbered WHERE sample_id - id_before > 1
"""

UNSENT_FRAMES = f"""
WITH {_NUMBERED_CTE}
SELECT recording, frame_id, min(sample_id) AS first_id, max(sample_id) AS last_id
FROM numbered GROUP BY recording, frame_id
HAVING count(*) = 4096 AND count(*) FILTER (
    isfinite(v_in) AND isfinite(measured_rpm)
    AND isfinite(vibration_1) AND isfinite(vibration_2) AND isfinite(vibration_3)) < 4096
"""
