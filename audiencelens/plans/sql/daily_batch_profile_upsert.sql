WITH RECURSIVE __MODEL__,
batch_summary AS (
  SELECT strftime(arrived_at AT TIME ZONE 'UTC', '%Y%m%d') AS batch, strftime(DATE '1970-01-01' + CAST(floor(max(event_ms) / 86400000.0) AS INTEGER), '%Y%m%d') AS day, mdn, app_id,
         CAST(sum(duration) AS BIGINT) AS total_duration
  FROM events WHERE length(app_id) > 0 GROUP BY 1, 3, 4
),
batch_joined AS (
  SELECT b.*, w.male, w.female, w.age1, w.age2, w.age3, w.age4, w.age5 FROM batch_summary b JOIN weights w ON b.app_id = w.app_id
),
batch_profiles_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY batch, mdn ORDER BY app_id) AS rn FROM batch_joined
),
batch_profiles_fold AS (
  SELECT batch, mdn, rn, day, CASE WHEN (male + female) <> 0 THEN CAST(CAST(male AS FLOAT) / ((male + female)) AS FLOAT)::DOUBLE ELSE 0.0 END AS male, CASE WHEN (male + female) <> 0 THEN CAST(CAST(female AS FLOAT) / ((male + female)) AS FLOAT)::DOUBLE ELSE 0.0 END AS female, CASE WHEN ((((age1 + age2) + age3) + age4) + age5) <> 0 THEN CAST(CAST(age1 AS FLOAT) / (((((age1 + age2) + age3) + age4) + age5)) AS FLOAT)::DOUBLE ELSE 0.0 END AS age1, CASE WHEN ((((age1 + age2) + age3) + age4) + age5) <> 0 THEN CAST(CAST(age2 AS FLOAT) / (((((age1 + age2) + age3) + age4) + age5)) AS FLOAT)::DOUBLE ELSE 0.0 END AS age2, CASE WHEN ((((age1 + age2) + age3) + age4) + age5) <> 0 THEN CAST(CAST(age3 AS FLOAT) / (((((age1 + age2) + age3) + age4) + age5)) AS FLOAT)::DOUBLE ELSE 0.0 END AS age3, CASE WHEN ((((age1 + age2) + age3) + age4) + age5) <> 0 THEN CAST(CAST(age4 AS FLOAT) / (((((age1 + age2) + age3) + age4) + age5)) AS FLOAT)::DOUBLE ELSE 0.0 END AS age4, CASE WHEN ((((age1 + age2) + age3) + age4) + age5) <> 0 THEN CAST(CAST(age5 AS FLOAT) / (((((age1 + age2) + age3) + age4) + age5)) AS FLOAT)::DOUBLE ELSE 0.0 END AS age5
  FROM batch_profiles_ranked WHERE rn = 1
  UNION ALL
  SELECT batch, mdn, rn, day,
    CASE WHEN gz <> 0 THEN (pmale + wmale * t) / gz ELSE pmale END,
    CASE WHEN gz <> 0 THEN (pfemale + wfemale * t) / gz ELSE pfemale END,
    CASE WHEN az <> 0 THEN (page1 + wage1 * t) / az ELSE page1 END, CASE WHEN az <> 0 THEN (page2 + wage2 * t) / az ELSE page2 END, CASE WHEN az <> 0 THEN (page3 + wage3 * t) / az ELSE page3 END, CASE WHEN az <> 0 THEN (page4 + wage4 * t) / az ELSE page4 END, CASE WHEN az <> 0 THEN (page5 + wage5 * t) / az ELSE page5 END
  FROM (
    SELECT r.batch, r.mdn, r.rn, p.day, r.total_duration::DOUBLE AS t,
      p.male AS pmale, r.male::DOUBLE AS wmale, p.female AS pfemale, r.female::DOUBLE AS wfemale, p.age1 AS page1, r.age1::DOUBLE AS wage1, p.age2 AS page2, r.age2::DOUBLE AS wage2, p.age3 AS page3, r.age3::DOUBLE AS wage3, p.age4 AS page4, r.age4::DOUBLE AS wage4, p.age5 AS page5, r.age5::DOUBLE AS wage5,
      (p.male + p.female) + (r.male::DOUBLE + r.female::DOUBLE) * r.total_duration::DOUBLE AS gz,
      ((((p.age1 + p.age2) + p.age3) + p.age4) + p.age5)
        + ((((r.age1::DOUBLE + r.age2::DOUBLE) + r.age3::DOUBLE) + r.age4::DOUBLE) + r.age5::DOUBLE)
          * r.total_duration::DOUBLE AS az
    FROM batch_profiles_fold p JOIN batch_profiles_ranked r ON r.batch = p.batch AND r.mdn = p.mdn AND r.rn = p.rn + 1
  ) step
),
batch_profiles_unrounded AS (
  SELECT day, batch, mdn, male, female, age1, age2, age3, age4, age5 FROM batch_profiles_fold QUALIFY rn = max(rn) OVER (PARTITION BY batch, mdn)
),
batch_profiles AS (
  SELECT day, batch, mdn, CASE WHEN male < 0 AND ((floor(abs(male) * 1000.0) + CASE WHEN ((abs(male) * 2048.0 - (floor(abs(male) * 1000.0) * 2.0 + 1.0)) - abs(male) * 32.0) >= abs(male) * 16.0 THEN 1.0 ELSE 0.0 END) / 1000.0) <> 0 THEN -((floor(abs(male) * 1000.0) + CASE WHEN ((abs(male) * 2048.0 - (floor(abs(male) * 1000.0) * 2.0 + 1.0)) - abs(male) * 32.0) >= abs(male) * 16.0 THEN 1.0 ELSE 0.0 END) / 1000.0) ELSE ((floor(abs(male) * 1000.0) + CASE WHEN ((abs(male) * 2048.0 - (floor(abs(male) * 1000.0) * 2.0 + 1.0)) - abs(male) * 32.0) >= abs(male) * 16.0 THEN 1.0 ELSE 0.0 END) / 1000.0) END AS male, CASE WHEN female < 0 AND ((floor(abs(female) * 1000.0) + CASE WHEN ((abs(female) * 2048.0 - (floor(abs(female) * 1000.0) * 2.0 + 1.0)) - abs(female) * 32.0) >= abs(female) * 16.0 THEN 1.0 ELSE 0.0 END) / 1000.0) <> 0 THEN -((floor(abs(female) * 1000.0) + CASE WHEN ((abs(female) * 2048.0 - (floor(abs(female) * 1000.0) * 2.0 + 1.0)) - abs(female) * 32.0) >= abs(female) * 16.0 THEN 1.0 ELSE 0.0 END) / 1000.0) ELSE ((floor(abs(female) * 1000.0) + CASE WHEN ((abs(female) * 2048.0 - (floor(abs(female) * 1000.0) * 2.0 + 1.0)) - abs(female) * 32.0) >= abs(female) * 16.0 THEN 1.0 ELSE 0.0 END) / 1000.0) END AS female, CASE WHEN age1 < 0 AND ((floor(abs(age1) * 1000.0) + CASE WHEN ((abs(age1) * 2048.0 - (floor(abs(age1) * 1000.0) * 2.0 + 1.0)) - abs(age1) * 32.0) >= abs(age1) * 16.0 THEN 1.0 ELSE 0.0 END) / 1000.0) <> 0 THEN -((floor(abs(age1) * 1000.0) + CASE WHEN ((abs(age1) * 2048.0 - (floor(abs(age1) * 1000.0) * 2.0 + 1.0)) - abs(age1) * 32.0) >= abs(age1) * 16.0 THEN 1.0 ELSE 0.0 END) / 1000.0) ELSE ((floor(abs(age1) * 1000.0) + CASE WHEN ((abs(age1) * 2048.0 - (floor(abs(age1) * 1000.0) * 2.0 + 1.0)) - abs(age1) * 32.0) >= abs(age1) * 16.0 THEN 1.0 ELSE 0.0 END) / 1000.0) END AS age1, CASE WHEN age2 < 0 AND ((floor(abs(age2) * 1000.0) + CASE WHEN ((abs(age2) * 2048.0 - (floor(abs(age2) * 1000.0) * 2.0 + 1.0)) - abs(age2) * 32.0) >= abs(age2) * 16.0 THEN 1.0 ELSE 0.0 END) / 1000.0) <> 0 THEN -((floor(abs(age2) * 1000.0) + CASE WHEN ((abs(age2) * 2048.0 - (floor(abs(age2) * 1000.0) * 2.0 + 1.0)) - abs(age2) * 32.0) >= abs(age2) * 16.0 THEN 1.0 ELSE 0.0 END) / 1000.0) ELSE ((floor(abs(age2) * 1000.0) + CASE WHEN ((abs(age2) * 2048.0 - (floor(abs(age2) * 1000.0) * 2.0 + 1.0)) - abs(age2) * 32.0) >= abs(age2) * 16.0 THEN 1.0 ELSE 0.0 END) / 1000.0) END AS age2, CASE WHEN age3 < 0 AND ((floor(abs(age3) * 1000.0) + CASE WHEN ((abs(age3) * 2048.0 - (floor(abs(age3) * 1000.0) * 2.0 + 1.0)) - abs(age3) * 32.0) >= abs(age3) * 16.0 THEN 1.0 ELSE 0.0 END) / 1000.0) <> 0 THEN -((floor(abs(age3) * 1000.0) + CASE WHEN ((abs(age3) * 2048.0 - (floor(abs(age3) * 1000.0) * 2.0 + 1.0)) - abs(age3) * 32.0) >= abs(age3) * 16.0 THEN 1.0 ELSE 0.0 END) / 1000.0) ELSE ((floor(abs(age3) * 1000.0) + CASE WHEN ((abs(age3) * 2048.0 - (floor(abs(age3) * 1000.0) * 2.0 + 1.0)) - abs(age3) * 32.0) >= abs(age3) * 16.0 THEN 1.0 ELSE 0.0 END) / 1000.0) END AS age3, CASE WHEN age4 < 0 AND ((floor(abs(age4) * 1000.0) + CASE WHEN ((abs(age4) * 2048.0 - (floor(abs(age4) * 1000.0) * 2.0 + 1.0)) - abs(age4) * 32.0) >= abs(age4) * 16.0 THEN 1.0 ELSE 0.0 END) / 1000.0) <> 0 THEN -((floor(abs(age4) * 1000.0) + CASE WHEN ((abs(age4) * 2048.0 - (floor(abs(age4) * 1000.0) * 2.0 + 1.0)) - abs(age4) * 32.0) >= abs(age4) * 16.0 THEN 1.0 ELSE 0.0 END) / 1000.0) ELSE ((floor(abs(age4) * 1000.0) + CASE WHEN ((abs(age4) * 2048.0 - (floor(abs(age4) * 1000.0) * 2.0 + 1.0)) - abs(age4) * 32.0) >= abs(age4) * 16.0 THEN 1.0 ELSE 0.0 END) / 1000.0) END AS age4, CASE WHEN age5 < 0 AND ((floor(abs(age5) * 1000.0) + CASE WHEN ((abs(age5) * 2048.0 - (floor(abs(age5) * 1000.0) * 2.0 + 1.0)) - abs(age5) * 32.0) >= abs(age5) * 16.0 THEN 1.0 ELSE 0.0 END) / 1000.0) <> 0 THEN -((floor(abs(age5) * 1000.0) + CASE WHEN ((abs(age5) * 2048.0 - (floor(abs(age5) * 1000.0) * 2.0 + 1.0)) - abs(age5) * 32.0) >= abs(age5) * 16.0 THEN 1.0 ELSE 0.0 END) / 1000.0) ELSE ((floor(abs(age5) * 1000.0) + CASE WHEN ((abs(age5) * 2048.0 - (floor(abs(age5) * 1000.0) * 2.0 + 1.0)) - abs(age5) * 32.0) >= abs(age5) * 16.0 THEN 1.0 ELSE 0.0 END) / 1000.0) END AS age5 FROM batch_profiles_unrounded
),
last_batch AS (
  SELECT mdn, (CASE WHEN male < 0 AND CAST(round(abs(male) * 1000.0) AS BIGINT) <> 0 THEN '-' ELSE '' END || CAST(CAST(round(abs(male) * 1000.0) AS BIGINT) // 1000 AS VARCHAR) || '.' || CASE WHEN rtrim(lpad(CAST(CAST(round(abs(male) * 1000.0) AS BIGINT) % 1000 AS VARCHAR), 3, '0'), '0') = '' THEN '0' ELSE rtrim(lpad(CAST(CAST(round(abs(male) * 1000.0) AS BIGINT) % 1000 AS VARCHAR), 3, '0'), '0') END) AS male, (CASE WHEN female < 0 AND CAST(round(abs(female) * 1000.0) AS BIGINT) <> 0 THEN '-' ELSE '' END || CAST(CAST(round(abs(female) * 1000.0) AS BIGINT) // 1000 AS VARCHAR) || '.' || CASE WHEN rtrim(lpad(CAST(CAST(round(abs(female) * 1000.0) AS BIGINT) % 1000 AS VARCHAR), 3, '0'), '0') = '' THEN '0' ELSE rtrim(lpad(CAST(CAST(round(abs(female) * 1000.0) AS BIGINT) % 1000 AS VARCHAR), 3, '0'), '0') END) AS female, (CASE WHEN age1 < 0 AND CAST(round(abs(age1) * 1000.0) AS BIGINT) <> 0 THEN '-' ELSE '' END || CAST(CAST(round(abs(age1) * 1000.0) AS BIGINT) // 1000 AS VARCHAR) || '.' || CASE WHEN rtrim(lpad(CAST(CAST(round(abs(age1) * 1000.0) AS BIGINT) % 1000 AS VARCHAR), 3, '0'), '0') = '' THEN '0' ELSE rtrim(lpad(CAST(CAST(round(abs(age1) * 1000.0) AS BIGINT) % 1000 AS VARCHAR), 3, '0'), '0') END) AS age1, (CASE WHEN age2 < 0 AND CAST(round(abs(age2) * 1000.0) AS BIGINT) <> 0 THEN '-' ELSE '' END || CAST(CAST(round(abs(age2) * 1000.0) AS BIGINT) // 1000 AS VARCHAR) || '.' || CASE WHEN rtrim(lpad(CAST(CAST(round(abs(age2) * 1000.0) AS BIGINT) % 1000 AS VARCHAR), 3, '0'), '0') = '' THEN '0' ELSE rtrim(lpad(CAST(CAST(round(abs(age2) * 1000.0) AS BIGINT) % 1000 AS VARCHAR), 3, '0'), '0') END) AS age2, (CASE WHEN age3 < 0 AND CAST(round(abs(age3) * 1000.0) AS BIGINT) <> 0 THEN '-' ELSE '' END || CAST(CAST(round(abs(age3) * 1000.0) AS BIGINT) // 1000 AS VARCHAR) || '.' || CASE WHEN rtrim(lpad(CAST(CAST(round(abs(age3) * 1000.0) AS BIGINT) % 1000 AS VARCHAR), 3, '0'), '0') = '' THEN '0' ELSE rtrim(lpad(CAST(CAST(round(abs(age3) * 1000.0) AS BIGINT) % 1000 AS VARCHAR), 3, '0'), '0') END) AS age3, (CASE WHEN age4 < 0 AND CAST(round(abs(age4) * 1000.0) AS BIGINT) <> 0 THEN '-' ELSE '' END || CAST(CAST(round(abs(age4) * 1000.0) AS BIGINT) // 1000 AS VARCHAR) || '.' || CASE WHEN rtrim(lpad(CAST(CAST(round(abs(age4) * 1000.0) AS BIGINT) % 1000 AS VARCHAR), 3, '0'), '0') = '' THEN '0' ELSE rtrim(lpad(CAST(CAST(round(abs(age4) * 1000.0) AS BIGINT) % 1000 AS VARCHAR), 3, '0'), '0') END) AS age4, (CASE WHEN age5 < 0 AND CAST(round(abs(age5) * 1000.0) AS BIGINT) <> 0 THEN '-' ELSE '' END || CAST(CAST(round(abs(age5) * 1000.0) AS BIGINT) // 1000 AS VARCHAR) || '.' || CASE WHEN rtrim(lpad(CAST(CAST(round(abs(age5) * 1000.0) AS BIGINT) % 1000 AS VARCHAR), 3, '0'), '0') = '' THEN '0' ELSE rtrim(lpad(CAST(CAST(round(abs(age5) * 1000.0) AS BIGINT) % 1000 AS VARCHAR), 3, '0'), '0') END) AS age5 FROM batch_profiles
  WHERE length(mdn) > 0 QUALIFY row_number() OVER (PARTITION BY mdn ORDER BY batch DESC) = 1
)
SELECT coalesce(n.mdn, o.mdn) AS mdn, CASE WHEN n.mdn IS NOT NULL THEN n.male ELSE o.male END AS male, CASE WHEN n.mdn IS NOT NULL THEN n.female ELSE o.female END AS female, CASE WHEN n.mdn IS NOT NULL THEN n.age1 ELSE o.age1 END AS age1, CASE WHEN n.mdn IS NOT NULL THEN n.age2 ELSE o.age2 END AS age2, CASE WHEN n.mdn IS NOT NULL THEN n.age3 ELSE o.age3 END AS age3, CASE WHEN n.mdn IS NOT NULL THEN n.age4 ELSE o.age4 END AS age4, CASE WHEN n.mdn IS NOT NULL THEN n.age5 ELSE o.age5 END AS age5
FROM profile_store o FULL OUTER JOIN last_batch n ON o.mdn = n.mdn
