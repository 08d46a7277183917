-- uses: predicted_ratings
SELECT title FROM predicted_ratings JOIN movies USING (movieid) WHERE round(prediction, 9) > 3.9e0
