SELECT subject_id FROM patients ORDER BY md5(concat('42:', subject_id)), subject_id LIMIT 10000
