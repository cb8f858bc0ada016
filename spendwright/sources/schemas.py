"""Explicit schemas for all inputs. Types are never inferred, so codes like ``15`` stay strings."""

# Columns selected from the publisher's transaction files, with their original names.
SOURCE_COLUMNS = (
    "contract_transaction_unique_key",
    "contract_award_unique_key",
    "award_id_piid",
    "modification_number",
    "transaction_number",
    "parent_award_id_piid",
    "federal_action_obligation",
    "total_dollars_obligated",
    "base_and_exercised_options_value",
    "current_total_value_of_award",
    "base_and_all_options_value",
    "potential_total_value_of_award",
    "action_date",
    "action_date_fiscal_year",
    "period_of_performance_start_date",
    "period_of_performance_current_end_date",
    "period_of_performance_potential_end_date",
    "awarding_agency_code",
    "awarding_agency_name",
    "awarding_sub_agency_code",
    "awarding_sub_agency_name",
    "awarding_office_code",
    "awarding_office_name",
    "recipient_uei",
    "recipient_name",
    "recipient_name_raw",
    "cage_code",
    "recipient_parent_uei",
    "recipient_parent_name",
    "recipient_country_code",
    "recipient_state_code",
    "recipient_city_name",
    "primary_place_of_performance_country_code",
    "primary_place_of_performance_state_code",
    "primary_place_of_performance_city_name",
    "award_type_code",
    "award_type",
    "type_of_contract_pricing_code",
    "type_of_contract_pricing",
    "transaction_description",
    "prime_award_base_transaction_description",
    "action_type_code",
    "action_type",
    "product_or_service_code",
    "product_or_service_code_description",
    "naics_code",
    "naics_description",
    "dod_acquisition_program_code",
    "dod_acquisition_program_description",
    "extent_competed_code",
    "extent_competed",
    "solicitation_procedures",
    "other_than_full_and_open_competition",
    "number_of_offers_received",
    "undefinitized_action",
    "multi_year_contract",
    "contracting_officers_determination_of_business_size",
    "usaspending_permalink",
    "initial_report_date",
    "last_modified_date",
)

RAW_SCHEMA = ", ".join(
    [
        *(f"{name} string" for name in SOURCE_COLUMNS),
        "_source_file string",
        "_loaded_at timestamp",
    ]
)

LOOKUP_SCHEMAS = {
    "supplier_ownership": """
        reported_parent_name string, valid_from date, valid_to date, supplier_name string,
        reason string""",
    "psc_group_names": "psc_group string, category_name string",
    "price_index_map": "psc_group string, series_id string, basis string",
}

INPUT_SCHEMAS = {
    "contract_transactions": RAW_SCHEMA,
    "source_archives": "volume_id bigint, file_name string, fetched_at timestamp, content binary",
    "search_pages": """
        page_id bigint, psc_code string, start_date date, end_date date, fetched_at timestamp,
        body string""",
    "load_log": """
        source_file string, rows_read bigint, rows_loaded bigint,
        net_obligation_loaded decimal(18,2), loaded_at timestamp""",
    "price_index": """
        series_id string, observation_date date, index_value decimal(18,6), series_name string,
        _loaded_at timestamp""",
    "price_downloads": """
        download_id bigint, series_id string, series_name string, fetched_at timestamp,
        content string""",
    **LOOKUP_SCHEMAS,
}
