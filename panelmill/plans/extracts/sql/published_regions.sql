SELECT * FROM ${member_region}
