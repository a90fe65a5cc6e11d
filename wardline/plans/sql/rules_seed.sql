SELECT name, "constraint", tag FROM dq_rules
