-- Row counts of the five published questions.
SELECT 'q1_article_volume' AS name, count(*) AS rows FROM ({article_volume})
UNION ALL SELECT 'q2_actor_event_index', count(*) FROM ({actor_event_index})
UNION ALL SELECT 'q3_actor_tone_counts', count(*) FROM ({actor_tone_counts})
UNION ALL SELECT 'q4_divisiveness', count(*) FROM ({divisiveness})
UNION ALL SELECT 'q5_relation_scores', count(*) FROM ({relation_scores})
