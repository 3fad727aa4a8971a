-- uses: purchases, order_payment_profile
SELECT
    region,
    used_promo_in_order,
    used_installments_in_order,
    count(*) AS users,
    count(*) FILTER (gap <= 90) AS converted,
    converted / users AS conversion_rate,
    avg(gap) FILTER (gap <= 90) AS avg_days_to_second
FROM (SELECT *, (epoch_us(next_bought) - epoch_us(bought)) / 86400e6 AS gap FROM purchases)
JOIN order_payment_profile USING (order_id)
WHERE order_no = 1 AND bought + INTERVAL 90 DAY <= latest
GROUP BY 1, 2, 3
