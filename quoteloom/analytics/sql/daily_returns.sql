-- uses: closes
SELECT today.id, today.day, today.quote_id, today.price, today.price / before.price - 1 AS day_return,
    before.quote_id AS quote_before, before.market_cap AS cap_before, before.market_cap_rank AS rank_before
FROM closes today JOIN closes before ON before.id = today.id AND before.day = today.day - 1
