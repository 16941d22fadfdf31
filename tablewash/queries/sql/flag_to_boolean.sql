SELECT row_no, video, coalesce(video = 'True', false) AS is_video FROM film_metadata
