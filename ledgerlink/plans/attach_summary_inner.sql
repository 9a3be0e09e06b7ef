WITH memos AS (
  SELECT account_id, order_date, order_id,
    CASE WHEN n = 1 THEN substr(coalesce(lines[1].title, ''), 1, 35) || '...'
         ELSE '(' || n || '): [' ||
           array_to_string(list_transform(lines, lambda x: coalesce(CAST(x.amount AS VARCHAR), '')), ', ') ||
           '] -- [' ||
           array_to_string(list_transform(lines, lambda x: '''' || substr(coalesce(x.title, ''), 1, 35) || '...'''), ', ') ||
           ']' END AS memo
  FROM item_memo_lines
)
SELECT o.account_id, o.file_id, o.line_no, o.order_id, o.order_date, o.total_charged, m.memo
FROM order_rows o JOIN memos m USING (account_id, order_date, order_id)
