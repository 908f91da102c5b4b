SELECT q.date, q.quoted, od.oil_price FROM quoted q JOIN oil_daily od ON od.date = q.date
