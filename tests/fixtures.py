"""A hand-sized event table with one case for each merge, search and tenure rule."""

import datetime as dt

from vitae.schemas import EVENT

AS_OF = dt.date(2024, 6, 30)


def job(name, start, end):
    return {"company_name": name, "date_from": start, "date_to": end}


def edge_events(spark):
    rows = [
        (1, "p1", "2023-01-05", ["SQL"], [job("Acme Labs", "2020-01-31", "2020-02-29")]),
        (2, "p1", "2023-01-20", ["SQL", "Spark"], [job("Acme Labs", "2020-01-31", "2020-02-29"), job("Globex", "2020-03-01", None)]),
        (3, "p2", "2023-01-10", ["SQL", "Spark", "Go"], [job("Globex", "2022-01-01", "2023-01-01")]),
        (4, "p3", "2023-01-11", ["Go", "Go", "Go", "Go"], [job("Initech", "2019-05-01", "2019-06-01"), job("Initech", "2021-01-01", "2021-02-15")]),
        (5, "p4", "2023-01-12", [], []),
        (6, "p5", "2023-02-01", [" spark "], [job("Acme Corp", "2023-01-30", "2023-02-28")]),
        (7, "p6", "2023-02-02", None, None),
    ]
    data = [
        {
            "event_seq": seq,
            "person_id": pid,
            "name": pid.upper(),
            "skills_before": None,
            "skills_after": skills,
            "new_skill": skills[-1] if skills else None,
            "date": day,
            "last_update": day,
            "profile_text": "text",
            "current_status": "employed",
            "companies": jobs,
        }
        for seq, pid, day, skills, jobs in rows
    ]
    return spark.createDataFrame(data, EVENT)
