-- All owner labels and registered names.
SELECT * REPLACE ('0x' || lower(hex(address)) AS address)
FROM (FROM owner_labels UNION ALL BY NAME FROM name_labels)
