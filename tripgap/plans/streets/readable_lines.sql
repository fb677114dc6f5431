-- The sound WKB lines, decoded from their hex digits into lists of [longitude, latitude].
WITH big_endian AS (
    SELECT
        * EXCLUDE (geom_wkb), hex(geom_wkb) AS text,
        list_transform(
            [text[11:18]] || regexp_extract_all(text[19:], '.{16}'),
            lambda word: (
                '0x' || if(text[:2] = '00', word, array_to_string(list_reverse(regexp_extract_all(word, '..')), ''))
            )::UBIGINT
        ) AS words
    FROM street_lines
    WHERE hex(geom_wkb)[:10] IN ('0102000000', '0000000002') AND octet_length(geom_wkb) >= 9
),
numbers AS (
    SELECT
        * EXCLUDE (text, words),
        list_transform(
            words[2:],
            lambda bits: if(bits >> 63 = 1, -1, 1)
                * ((bits & 4503599627370495) / pow(2, 52) + sign((bits >> 52) & 2047))
                * pow(2, greatest((bits >> 52) & 2047, 1)::INT - 1023)
        ) AS flat
    FROM big_endian
    WHERE words[1] >= 2 AND length(text) = 18 + 32 * words[1]
        AND NOT list_contains(list_transform(words[2:], lambda bits: (bits >> 52) & 2047), 2047)
)
SELECT
    * EXCLUDE (flat),
    list_transform(list_zip(flat[1:-1:2], flat[2:-1:2]), lambda pair: [pair[1], pair[2]]) AS points
FROM numbers
