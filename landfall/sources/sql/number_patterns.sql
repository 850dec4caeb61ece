-- What a delivered field of each numeric type may look like, missing values included.
SELECT
    ' *([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|nan)? *' AS double_pattern,
    ' *([+-]?[0-9]+|NaN|nan)? *' AS int_pattern,
    ' *([+-]?[0-9]+(\.0+)?|NaN|nan)? *' AS id_pattern
