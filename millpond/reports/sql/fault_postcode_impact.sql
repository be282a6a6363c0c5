-- Incidents per postcode sector, with their customers shared equally among their sectors.
WITH incidents AS (
    SELECT
        incidentreference,
        max(try_cast(nocustomeraffected AS BIGINT))
            FILTER (regexp_full_match(nocustomeraffected, '[+-]?\d{1,15}')) AS peak,
        bool_or(incidenttypename = 'Planned') AS is_planned
    FROM fault_rows
    GROUP BY incidentreference
),
touched AS (
    SELECT DISTINCT incidentreference, upper(trim(piece, ' ')) AS sector
    FROM (SELECT incidentreference, unnest(string_split(postcodesaffected, ';')) AS piece FROM fault_rows)
    WHERE sector <> ''
),
shares AS (
    SELECT sector, is_planned, coalesce(peak, 0) / count(*) OVER (PARTITION BY incidentreference) AS share
    FROM touched JOIN incidents USING (incidentreference)
)
SELECT sector, count(*) AS incidents, count(*) FILTER (is_planned) AS planned_incidents, sum(share) AS customers
FROM shares
GROUP BY sector
