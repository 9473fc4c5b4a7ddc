SELECT phone_id, party_id,
    if(upper(trim(phone_type, ' ')) = 'CELL PHONE', 'CELL', upper(trim(phone_type, ' '))) AS clean_type,
    phone_type IN ('CELL', 'MOBILE') AS listed,
    clean_type IN ('CELL', 'MOBILE') AND NOT listed AS missed
FROM phones
