SELECT sentiments AS given_label, label AS scored_label, count(*) AS reviews,
       count(*) / sum(count(*)) OVER (PARTITION BY sentiments) AS share_of_given,
       count(*) / sum(count(*)) OVER (PARTITION BY label) AS share_of_scored
FROM labelled_reviews r JOIN text_scores t ON r.comments IS NOT DISTINCT FROM t.comments
GROUP BY sentiments, label
