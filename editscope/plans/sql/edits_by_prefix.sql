SELECT revid, user, title, timestamp, size, category FROM revisions
WHERE starts_with(lower(user), lower('10.20.'))
