SELECT sha256(person_id) AS person_hash, sha256(name) AS name_hash, department FROM people
