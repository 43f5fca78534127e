source AS (SELECT * FROM creatures),
${flat}
