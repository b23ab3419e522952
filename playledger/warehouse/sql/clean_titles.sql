SELECT * EXCLUDE (_loaded_at) REPLACE (
           trim(title_name, ' ') AS title_name, trim(genre, ' ') AS genre, trim(sub_genre, ' ') AS sub_genre,
           trim(internal_team, ' ') AS internal_team, trim(engine, ' ') AS engine),
       _loaded_at AS loaded_at
FROM raw_titles
