-- total_items_sold: fact rows.
SELECT total_items_sold FROM measures_overall
