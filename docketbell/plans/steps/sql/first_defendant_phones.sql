SELECT party_id, case_id, case_number, case_type, filed_date, case_party_id, connection_type,
    phone_id, phone_type, phone_number
FROM cases JOIN case_parties USING (case_id) JOIN phones USING (party_id)
WHERE party_id = first_defendant_id AND phone_type IN ('CELL', 'MOBILE')
