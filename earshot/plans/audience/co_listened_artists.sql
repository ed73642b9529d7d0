SELECT artist, place, other_artist, shared_listeners, overlap FROM co_listened
