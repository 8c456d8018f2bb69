SELECT user_id, movie_id, old_list.rank AS old_rank, new_list.rank AS new_rank,
       CASE WHEN old_rank IS NULL THEN 'added'
            WHEN new_rank IS NULL THEN 'removed' ELSE 'moved' END AS change
FROM lists_when_saved AS old_list
FULL JOIN (SELECT * FROM ranked_unseen WHERE rank <= 10) AS new_list USING (user_id, movie_id)
WHERE old_rank IS DISTINCT FROM new_rank
