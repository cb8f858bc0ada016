-- Every distinct text of the typed source columns, with what it reads as.
WITH texts AS (
    SELECT DISTINCT unnest([
        federal_action_obligation, base_and_all_options_value, current_total_value_of_award,
        potential_total_value_of_award, number_of_offers_received, action_date_fiscal_year,
        action_date, period_of_performance_start_date, period_of_performance_current_end_date,
        period_of_performance_potential_end_date, initial_report_date, last_modified_date,
        total_dollars_obligated
    ]) AS raw
    FROM contract_transactions
), forms AS (
    SELECT raw, trim(raw, ' ') AS bare,
        CASE WHEN regexp_full_match(bare, '[+-]?\d{1,15}(\.\d+)?') THEN bare END AS digits,
        regexp_extract(
            bare, '^(\d{4}-\d\d-\d\d)(?: ([01]\d|2[0-3]):([0-5]\d):([0-5]\d))?([+-]\d\d)?$',
            ['d', 'h', 'm', 's', 'zone']) AS moment
    FROM texts
)
SELECT raw,
    digits::DECIMAL(18, 2) AS as_amount,
    digits::DECIMAL(18, 0)::BIGINT AS as_whole,
    CASE WHEN regexp_full_match(bare, '\d{4}') THEN try_cast(bare AS INTEGER) END AS as_year,
    CASE WHEN moment.d NOT LIKE '0000%' THEN try_cast(moment.d AS DATE) END AS as_day,
    timezone('UTC', as_day::TIMESTAMP + to_seconds(
        3600 * coalesce(try_cast(moment.h AS INTEGER), 0)
        + 60 * coalesce(try_cast(moment.m AS INTEGER), 0)
        + coalesce(try_cast(moment.s AS INTEGER), 0)
        - 3600 * coalesce(try_cast(moment.zone AS INTEGER), 0))) AS as_instant
FROM forms
