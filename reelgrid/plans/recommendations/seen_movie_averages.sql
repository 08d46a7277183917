-- uses: seen_unseen_averages
SELECT movieid, average FROM seen_unseen_averages WHERE seen
