SELECT folder, user_id, artist_id, rating FROM folder_ratings
