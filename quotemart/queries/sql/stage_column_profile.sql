WITH profiles AS (
    SELECT {
        n_rows: count(*),
        n_null: count(*) - count(COLUMNS(*)),
        n_distinct: count(DISTINCT COLUMNS(*)),
        min_value: min(COLUMNS(*))::VARCHAR,
        max_value: max(COLUMNS(*))::VARCHAR
    }
    FROM stage_quotes
)
SELECT column_name, profile.* FROM (UNPIVOT profiles ON COLUMNS(*) INTO NAME column_name VALUE profile)
