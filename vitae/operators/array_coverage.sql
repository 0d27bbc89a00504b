-- Events with and without skills and employers.
SELECT count(*) FILTER (WHERE coalesce(len(skills_after), 0) > 0) AS with_skills,
       count(*) FILTER (WHERE coalesce(len(skills_after), 0) = 0) AS without_skills,
       count(*) FILTER (WHERE coalesce(len(companies), 0) > 0) AS with_companies,
       count(*) FILTER (WHERE coalesce(len(companies), 0) = 0) AS without_companies
FROM profile_events
