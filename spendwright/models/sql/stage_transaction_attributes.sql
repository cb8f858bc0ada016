-- needs: staged
SELECT transaction_key, action_month,
    starting.as_day AS performance_start_date,
    ending.as_day AS performance_potential_end_date,
    all_options.as_amount AS base_and_all_options_value,
    current_value.as_amount AS current_total_value_of_award,
    potential.as_amount AS potential_total_value_of_award,
    last_modified_at, recipient_name, scope_basis, extent_competed, offers_received,
    acquisition_program
FROM staged s
LEFT JOIN readable_values starting ON starting.raw = s.source.period_of_performance_start_date
LEFT JOIN readable_values ending ON ending.raw = s.source.period_of_performance_potential_end_date
LEFT JOIN readable_values all_options ON all_options.raw = s.source.base_and_all_options_value
LEFT JOIN readable_values current_value ON current_value.raw = s.source.current_total_value_of_award
LEFT JOIN readable_values potential ON potential.raw = s.source.potential_total_value_of_award
