SELECT * FROM hearings
