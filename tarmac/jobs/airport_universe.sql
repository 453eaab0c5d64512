-- Every raw origin or destination code, with the roles it plays.
SELECT code, bool_or(is_origin) AS as_origin, bool_or(NOT is_origin) AS as_dest
FROM (SELECT origin AS code, TRUE AS is_origin FROM flight_records
      UNION ALL
      SELECT dest AS code, FALSE AS is_origin FROM flight_records) u
WHERE code IS NOT NULL
GROUP BY code
