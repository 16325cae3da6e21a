-- The runs of the estimate that the queries look at. A run sees the rows loaded by known_at.
SELECT run, now, known_at, CAST(now + INTERVAL 8 HOUR AS DATE) AS today
FROM (VALUES
    ('today',           TIMESTAMP '2024-01-30 12:00:00', TIMESTAMPTZ 'infinity'),
    ('yesterday',       TIMESTAMP '2024-01-29 12:00:00', TIMESTAMPTZ 'infinity'),
    ('restated',        TIMESTAMP '2024-01-28 12:00:00', TIMESTAMPTZ 'infinity'),
    ('as_first_known',  TIMESTAMP '2024-01-28 12:00:00', TIMESTAMPTZ '2024-01-28 12:00:00+00')
) AS clocks (run, now, known_at)
