-- uses: neighbour_table
SELECT bin::INT AS bin, bin / 20 AS lower_edge, count(similarity) AS recommendations,
       recommendations / nullif(sum(recommendations) OVER (), 0) AS share
FROM range(20) AS bins (bin)
LEFT JOIN (SELECT round(similarity, 9) AS similarity FROM neighbour_table WHERE rank <= 5)
  ON similarity >= bin / 20 AND (similarity < (bin + 1) / 20 OR bin = 19)
GROUP BY bins.bin
