SELECT *, NULL::BIGINT AS genre_id, 'pending' AS status FROM new_book
