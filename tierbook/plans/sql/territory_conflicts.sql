SELECT winner.territory_id AS winner_id, loser.territory_id AS loser_id, source, account AS field_value,
    winner.sales_rep AS winner_rep, loser.sales_rep AS loser_rep,
    greatest(winner.valid_from, loser.valid_from) AS overlap_from,
    least(winner.valid_until, loser.valid_until) AS overlap_until
FROM assignments AS winner JOIN assignments AS loser USING (source, account)
WHERE winner_id < loser_id AND winner_rep <> loser_rep AND overlap_from < least(winner.stop, loser.stop)
