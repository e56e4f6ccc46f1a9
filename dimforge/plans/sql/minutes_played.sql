-- Minutes text to fractional minutes.
SELECT game_id, team_id, player_id, "min",
       CASE WHEN "min" IS NULL OR "min" = '' THEN NULL
            ELSE CAST(
                CASE WHEN regexp_full_match(trim(split_part("min", ':', 1)), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
                     THEN CAST(trim(split_part("min", ':', 1)) AS DOUBLE) END
                + CASE WHEN strpos("min", ':') = 0 THEN 0.0
                       WHEN regexp_full_match(trim(split_part("min", ':', 2)), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
                       THEN CAST(trim(split_part("min", ':', 2)) AS DOUBLE) END / 60
            AS FLOAT) END AS m_minutes
FROM game_details
