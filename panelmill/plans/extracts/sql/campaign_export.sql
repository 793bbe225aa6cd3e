SELECT * FROM campanyas
