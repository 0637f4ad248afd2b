SELECT user_id, birthday, user_age AS age FROM {user_dimension} WHERE birthday IS NOT NULL
