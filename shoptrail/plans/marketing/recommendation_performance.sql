WITH tracked AS ({{tracked_events}}),
followed AS (
    SELECT
        store_id, collection,
        EXISTS (
            FROM tracked AS later
            WHERE later.collection = 'add_to_cart' AND later.device_id = this.device_id
                AND later.product_id = nullif(this.product_id, '')
                AND later.time_stamp BETWEEN this.time_stamp AND this.time_stamp + 86400
        ) AS is_added,
        EXISTS (
            FROM ({{ordered_products}}) AS later
            WHERE later.device_id = this.device_id AND later.product_id = this.product_id
                AND later.time_stamp BETWEEN this.time_stamp AND this.time_stamp + 86400
        ) AS is_ordered
    FROM tracked AS this
    WHERE collection IN ('recommendation_shown', 'recommendation_clicked')
)
SELECT
    coalesce(store_id, '') AS store_id,
    count(*) FILTER (collection = 'recommendation_shown') AS shown,
    count(*) FILTER (collection = 'recommendation_clicked') AS clicked,
    clicked / nullif(shown, 0) AS click_rate,
    count(*) FILTER (collection = 'recommendation_clicked' AND is_added) AS clicks_added,
    count(*) FILTER (collection = 'recommendation_clicked' AND is_ordered) AS clicks_ordered
FROM followed
GROUP BY 1
