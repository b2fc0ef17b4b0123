SELECT ShiftID AS shift_id, Name AS shift, StartTime AS start_shift, EndTime AS end_shift
FROM work_shift
