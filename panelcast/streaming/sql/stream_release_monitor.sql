SELECT
    coalesce(metro, '') AS metro, make_timestamp(epoch_us(feed.published_at))::DATE AS published_on,
    count(*) AS updates,
    count(*) FILTER (checked.region_id IS NULL) AS invalid,
    count(checked.region_id) - count(checked.zhvi) AS withdrawn,
    count(*) FILTER (checked.zhvi <= 0) AS non_positive
FROM (SELECT DISTINCT update_id, metro, published_at FROM price_updates) feed
LEFT JOIN valid_updates checked USING (update_id)
GROUP BY ALL
