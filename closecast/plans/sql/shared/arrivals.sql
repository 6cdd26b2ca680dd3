SELECT msg_offset, row_number() OVER (ORDER BY msg_offset) AS arrival_no, count(*) OVER () AS arrivals FROM bar_messages
