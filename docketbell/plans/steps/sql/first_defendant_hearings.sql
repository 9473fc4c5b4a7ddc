SELECT case_id, party_id, case_number, case_type, filed_date, case_party_id, connection_type,
    hearing_id, session_id, hearing_type_id, start_at
FROM cases JOIN case_parties USING (case_id) JOIN hearings USING (case_id)
WHERE party_id = first_defendant_id
