-- Unicode lower-cases the dotted capital I to two code points; DuckDB's lower would drop the dot.
SELECT * REPLACE (
    array_to_string([upper(word[1]) || lower(replace(word[2:], chr(304), 'i' || chr(775)))
                     FOR word IN split(employment_type, ' ')], ' ') AS employment_type,
    array_to_string([upper(word[1]) || lower(replace(word[2:], chr(304), 'i' || chr(775)))
                     FOR word IN split(status, ' ')], ' ') AS status
)
FROM hcp_roster
