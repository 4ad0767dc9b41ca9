-- Monthly hours and expenses per deliverable side by side; an absent side counts zero.
SELECT deliverable_id, project_id, month_start_date,
           CASE WHEN hp AND ep THEN coalesce(actual_hours, 0) WHEN hp THEN actual_hours ELSE 0 END AS actual_hours,
           CASE WHEN hp AND ep THEN coalesce(actual_expenses, 0) WHEN ep THEN actual_expenses ELSE 0 END AS actual_expenses,
           CASE WHEN hp AND ep THEN coalesce(billable_expenses, 0) WHEN ep THEN billable_expenses ELSE 0 END
               AS billable_expenses,
           CASE WHEN hp AND ep THEN coalesce(non_billable_expenses, 0) WHEN ep THEN non_billable_expenses ELSE 0 END
               AS non_billable_expenses
    FROM (
        SELECT coalesce(h.deliverable_id, x.deliverable_id) AS deliverable_id,
               coalesce(h.project_id, x.project_id) AS project_id,
               coalesce(h.month_start_date, x.month_start_date) AS month_start_date,
               h.actual_hours, x.actual_expenses, x.billable_expenses, x.non_billable_expenses,
               h.deliverable_id IS NOT NULL AS hp, x.deliverable_id IS NOT NULL AS ep
        FROM (
            SELECT dl.deliverableid AS deliverable_id, dl.projectid AS project_id, hh.m AS month_start_date,
                   hh.actual_hours
            FROM deliverable dl
            JOIN (SELECT deliverableid, CAST(date_trunc('month', CASE WHEN regexp_matches(trim(date), '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(substr(trim(date), 1, 10), '%Y-%m-%d') AS DATE) END) AS DATE) AS m, sum(hours) AS actual_hours
                  FROM consultantdeliverable WHERE CASE WHEN regexp_matches(trim(date), '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(substr(trim(date), 1, 10), '%Y-%m-%d') AS DATE) END IS NOT NULL GROUP BY 1, 2) hh
              ON hh.deliverableid = dl.deliverableid
        ) h
        FULL JOIN (
            SELECT dl.deliverableid AS deliverable_id, dl.projectid AS project_id, ee.m AS month_start_date,
                   ee.actual_expenses, ee.billable_expenses, ee.non_billable_expenses
            FROM deliverable dl
            JOIN (SELECT projectid, deliverableid, CAST(date_trunc('month', CASE WHEN regexp_matches(trim(date), '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(substr(trim(date), 1, 10), '%Y-%m-%d') AS DATE) END) AS DATE) AS m, sum(amount) AS actual_expenses,
                         sum(CASE WHEN is_billable = 1 THEN amount ELSE 0 END) AS billable_expenses,
                         sum(CASE WHEN is_billable = 0 THEN amount ELSE 0 END) AS non_billable_expenses
                  FROM projectexpense WHERE CASE WHEN regexp_matches(trim(date), '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(substr(trim(date), 1, 10), '%Y-%m-%d') AS DATE) END IS NOT NULL GROUP BY 1, 2, 3) ee
              ON ee.deliverableid = dl.deliverableid AND ee.projectid = dl.projectid
        ) x ON h.deliverable_id = x.deliverable_id AND h.month_start_date = x.month_start_date
    ) j
