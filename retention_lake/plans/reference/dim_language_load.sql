-- Language dimension after a first load: keys in language_id order.
SELECT row_number() OVER (ORDER BY language_id) AS language_sk, language_id, language_name, popularity_score,
       script_type, native_speakers_millions
FROM (SELECT DISTINCT * FROM languages)
