-- Country names, each with the lower-cased spellings that stand for it.
SELECT * FROM (
    VALUES ('United States', ['u.s.', 'us', 'usa', 'united states']),
        ('Canada', ['canada']),
        ('Germany', ['germany']),
        ('France', ['france']),
        ('United Kingdom', ['uk', 'united kingdom'])
) known(name, spellings)
