SELECT (${delivery/item_count}) AS pizza_count,
       (${delivery/order_count}) AS unique_customer_orders,
       (${delivery/largest_order}) AS max_pizza_count,
       (${delivery/both_changes}) AS count_pizza_delivered,
       (${delivery/duration_range}) AS difference_delivery_time
