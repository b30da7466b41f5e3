-- candidate batches of the runs of "rp" (run purchases restricted to the wanted runs)
rbasket AS (SELECT * FROM (SELECT *, max(created_at) OVER (PARTITION BY run_date, customer_id) AS mx FROM rp)
            WHERE created_at = mx),
rtop AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY sku ORDER BY frequency DESC NULLS FIRST, next_sku ASC) AS rn
                        FROM item_model) WHERE rn <= 20),
batches AS (SELECT b.customer_id, b.order_id, b.sku, b.name, t.support, t.sku AS model_sku, t.not_last_count,
                   t.next_sku, t.next_name, t.frequency, t.score, b.run_at AS updated_at
            FROM rbasket b JOIN rtop t ON b.sku = t.sku)
