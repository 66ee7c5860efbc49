WITH RECURSIVE uses AS (
    SELECT DISTINCT user_id, card_id FROM payment_history WHERE user_id IS NOT NULL AND card_id IS NOT NULL
),
linked AS (
    SELECT DISTINCT a.user_id, b.user_id AS other FROM uses AS a JOIN uses AS b USING (card_id)
),
reached AS (
    SELECT user_id, user_id AS origin FROM uses
    UNION
    SELECT other, origin FROM reached JOIN linked USING (user_id) WHERE origin < other
),
members AS (
    SELECT user_id, min(origin) AS ring_id FROM reached GROUP BY user_id
)
SELECT user_id, ring_id, ring_riders, ring_cards
FROM members
JOIN (
    SELECT ring_id, count(DISTINCT user_id) AS ring_riders, count(DISTINCT card_id) AS ring_cards
    FROM members JOIN uses USING (user_id)
    GROUP BY ring_id
) USING (ring_id)
WHERE ring_riders >= 2
