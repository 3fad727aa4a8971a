-- uses: order_transfer_flag
SELECT user_id, region, max(money_flag) AS used_money_transfer
FROM order_transfer_flag
GROUP BY ALL
