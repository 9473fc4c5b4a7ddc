SELECT case_id, party_id, case_number, case_type, filed_date, case_party_id, connection_type
FROM cases JOIN case_parties USING (case_id)
WHERE party_id = first_defendant_id
