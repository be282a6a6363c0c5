-- The current state of each power incident.
WITH latest AS (
    SELECT
        incidentreference,
        powercuttype AS state,
        CASE WHEN regexp_full_match(
            creationdatetime,
            '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?)?(Z|[+-]\d\d:[0-5]\d)?)?'
        ) THEN try_cast(regexp_replace(creationdatetime, '^(.{16})([Z+-])', '\1:00\2') AS TIMESTAMPTZ) END AS created,
        CASE WHEN regexp_full_match(
            restoreddatetime,
            '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?)?(Z|[+-]\d\d:[0-5]\d)?)?'
        ) THEN try_cast(regexp_replace(restoreddatetime, '^(.{16})([Z+-])', '\1:00\2') AS TIMESTAMPTZ) END AS restored
    FROM fault_rows
    QUALIFY row_number() OVER (PARTITION BY incidentreference ORDER BY fetched_at DESC, row_id DESC) = 1
),
seen AS (
    SELECT
        incidentreference,
        min(fetched_at) AT TIME ZONE 'UTC' AS first_seen,
        max(fetched_at) AT TIME ZONE 'UTC' AS last_seen,
        count(DISTINCT fetched_at) AS sightings,
        max(try_cast(nocustomeraffected AS BIGINT))
            FILTER (regexp_full_match(nocustomeraffected, '[+-]?\d{1,15}')) AS peak_customers
    FROM fault_rows
    GROUP BY incidentreference
)
SELECT
    seen.*,
    state,
    if(restored >= created, (epoch_us(restored) - epoch_us(created)) // 1000000, NULL) AS outage_seconds
FROM seen JOIN latest USING (incidentreference)
