-- Total traffic per vehicle class.
-- needs: listed_facts
SELECT type_name, sum(count)::BIGINT AS total FROM listed_facts GROUP BY ALL
