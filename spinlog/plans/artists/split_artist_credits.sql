-- The members of each stored credit, linked to their own artist rows so that guests can be counted.
WITH credits AS (
    SELECT id, list_filter(list_transform(
        regexp_split_to_array(name, '(?i),| feat\. | ft\. | featuring | x | & '), lambda piece: trim(piece, ' ')
    ), lambda piece: piece <> '') AS pieces
    FROM stored_artists
), members AS (
    SELECT id AS artist_id, generate_subscripts(pieces, 1)::INTEGER AS member_no, unnest(pieces) AS member FROM credits
)
SELECT *, (SELECT min(id) FROM stored_artists WHERE lower(trim(name, ' ')) = lower(member)) AS member_id FROM members
