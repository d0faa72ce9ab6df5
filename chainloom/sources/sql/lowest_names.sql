-- Each address with its lowest registered name.
SELECT '0x' || lower(hex(address)) AS address, min(name) AS name
FROM name_labels
GROUP BY 1
