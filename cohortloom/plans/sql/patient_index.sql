FROM $case_index UNION ALL FROM $control_index
