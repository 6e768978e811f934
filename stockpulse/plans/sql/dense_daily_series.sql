-- needs: dense_series
SELECT * FROM dense_series
