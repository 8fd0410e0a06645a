-- uses: waiting_movies, last_day_cycles
SELECT stored_movies, new_movies, new_movies > 0 AND new_movies >= 0.05 * stored_movies AS enough_new,
       recent_similarity,
       coalesce(round(recent_similarity, 9) < 0.05, false) AS degraded, enough_new OR degraded AS retrain
FROM (SELECT count(*) AS stored_movies FROM movies), (SELECT count(*) AS new_movies FROM waiting_movies),
     (SELECT avg(avg_similarity) AS recent_similarity FROM last_day_cycles WHERE rec_success_rate <> 0)
