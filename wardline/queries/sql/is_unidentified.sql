upper(trim(patient_id, ' ')) IN ('PT00000', 'NONE', '')
