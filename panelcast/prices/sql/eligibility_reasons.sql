SELECT
    row_no, region_id, months_present,
    CASE
        WHEN state_code IS DISTINCT FROM 'TX' THEN 'other_state'
        WHEN NOT has_metro THEN 'no_metro'
        WHEN months_present < 60 THEN 'short_history'
        WHEN row_no NOT IN (SELECT row_no FROM filter_eligible_cities) THEN 'small_metro'
        ELSE 'kept'
    END AS verdict
FROM source_histories
