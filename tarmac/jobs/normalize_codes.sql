-- Carrier and airport codes of every flight row with outer white space
-- (Python's str.isspace set) removed and upper-cased.
WITH ws AS (SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) AS w)
SELECT source_file, row_num,
       upper(trim(op_unique_carrier, (SELECT w FROM ws))) AS airline_code,
       upper(trim(origin, (SELECT w FROM ws))) AS origin_code,
       upper(trim(dest, (SELECT w FROM ws))) AS dest_code
FROM flight_records
